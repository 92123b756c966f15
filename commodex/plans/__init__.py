"""End-to-end jobs. Functions named ``run_*`` take ``(spark, landing_root)``."""
