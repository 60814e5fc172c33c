"""Named jobs: each reads the tables at a location and runs one report or change."""
