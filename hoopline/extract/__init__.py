"""Extract typed standings, rosters, contracts and player statistics from saved pages."""
