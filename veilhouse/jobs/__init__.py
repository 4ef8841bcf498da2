"""Batch jobs that write data: table loads, maintenance and exports."""
