"""Multi-step jobs: imports into the reading store, month close and the dashboard."""
