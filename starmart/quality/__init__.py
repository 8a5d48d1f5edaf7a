"""Data quality checks and reconciliation reports for rows excluded from the loads."""
