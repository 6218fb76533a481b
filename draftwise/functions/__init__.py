"""Column expressions shared by the jobs: slots, traits, hash draws, text and JSON helpers."""
