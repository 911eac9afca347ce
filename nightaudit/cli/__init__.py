"""CLI entry points: ``refresh``, ``update``, ``stream``, ``report`` and ``export``."""
