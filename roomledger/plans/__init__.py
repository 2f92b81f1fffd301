"""Ready-made jobs: read a folder of tables, run one report with fixed parameters."""
