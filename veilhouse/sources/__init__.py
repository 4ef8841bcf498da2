"""Readers and writers for CSV inputs and exports, day-partitioned tables and scratch space."""
