"""Column expressions and small in-task helpers. Nothing here shuffles or starts a job."""
