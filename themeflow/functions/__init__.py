"""Column expressions shared by the jobs: windows, null-safe arithmetic, formatting."""
