"""The jobs: migrations, views, reports and load checks."""
