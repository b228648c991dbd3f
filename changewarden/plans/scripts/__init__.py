"""Static analysis of SQL scripts and file names: schemas, grants, rollbacks and dependencies."""
