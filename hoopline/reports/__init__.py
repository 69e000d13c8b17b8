"""Reports on payroll, teams, players and stage table data quality."""
