"""The feed catch-up load as a Structured Streaming job."""
