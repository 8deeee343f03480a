"""Multi-step batch jobs that write tables: load, export, refresh, publish and daily briefing."""
