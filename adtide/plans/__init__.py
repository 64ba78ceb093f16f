"""Jobs: operator chains over a folder of landed tables."""
