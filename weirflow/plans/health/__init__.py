"""Stream health: metrics, alerts and trends from streaming query event logs."""
