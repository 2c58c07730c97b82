"""The warehouse plans: dimensions, pricing stages, facts, build, checks and reports."""
