"""visitlake: Spark jobs that load, validate and summarise e-mail campaign
visit reports across bronze, silver and gold layers."""

__version__ = "0.1.0"
