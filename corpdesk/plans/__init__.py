"""Query plans: the four views, the console and script reports, and analytics jobs."""
