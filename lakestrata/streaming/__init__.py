"""Stream jobs: consume topics, land feeds and device payloads with checkpoints."""
