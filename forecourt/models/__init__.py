"""Statistical models of fuel prices."""
