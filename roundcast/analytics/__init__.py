"""Reports on maps, sides, players and positions."""
