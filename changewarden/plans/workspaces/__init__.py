"""Run workspaces: scripts, connection properties, database provisioning and output files."""
