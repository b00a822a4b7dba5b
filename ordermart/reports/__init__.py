"""Reports, dashboard metrics and analyses."""
