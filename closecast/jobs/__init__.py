"""Daily jobs: one pipeline per line of business stages its extracts and publishes its reports."""
