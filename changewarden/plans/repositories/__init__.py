"""Analyze a repository's current files: layout, engine, build file, changelogs and checksums."""
