"""Structured Streaming services. Each can be stopped and resumed from its checkpoint directory."""
