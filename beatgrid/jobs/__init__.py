"""Idempotent batch jobs that write tables. Each can be interrupted and rerun without duplicating or losing rows."""
