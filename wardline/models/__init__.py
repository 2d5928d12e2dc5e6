"""Statistical models of revisits, stays and patients."""
