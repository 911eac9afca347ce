"""A character-by-character CSV parser, used as a reference implementation for the library's parsing."""

from __future__ import annotations

import hashlib


def reference_parse_records(content: str) -> list[list[str]] | None:
    """Return all records, including the header, or None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    for character in content.removeprefix("\N{BOM}") + "\n":
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            field, state = field + character, "plain"
    return None if state == "quoted" else records


def reference_checksum(*contents: bytes) -> str:
    """Compute the combined checksum of the files line by line. Assumes LF line endings."""

    def digest(values: list) -> str:
        return hashlib.sha256(" ".join(map(str, values)).encode()).hexdigest()

    def hash_file(content: bytes) -> str:
        line_hashes = [
            hashlib.sha256(line).hexdigest()
            for line in content.removesuffix(b"\n").split(b"\n")
        ]
        hash_parts = [
            [int(line_hash[start : start + 15], 16) for line_hash in line_hashes]
            for start in (0, 15)
        ]
        weighted_sums = [
            sum(line_index * value for line_index, value in enumerate(part))
            for part in hash_parts
        ]
        return digest([len(content), *map(sum, hash_parts), *weighted_sums])

    return digest(sorted(map(hash_file, contents)))
