"""Data sources and sinks: tables, landed JSON files and historical replays."""
