"""Multi-step jobs that move data through the bronze, silver and gold layers."""
