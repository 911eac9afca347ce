WITH RECURSIVE aliases AS (
    SELECT DISTINCT hotel_id, lower(hotel_name) AS name, lower(nullif(trim(raw.city, ' '), '')) AS place
    FROM normalised_hotels
    WHERE hotel_id <> ''
), reach (hotel_id, other) AS (
    SELECT hotel_id, hotel_id FROM aliases
    UNION
    SELECT reach.hotel_id, far.hotel_id
    FROM reach JOIN aliases near ON near.hotel_id = reach.other JOIN aliases far USING (name, place)
)
SELECT hotel_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY hotel_id
