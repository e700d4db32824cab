"""Multi-step plans: the stats report, analytics and runnable jobs."""
