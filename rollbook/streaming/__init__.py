"""Structured Streaming jobs that keep tables and upload files up to date.

Late data is never dropped, so none of the streams uses a watermark. Results do not depend on micro-batch
boundaries, arrival order or redelivery, and each job can recover from an interruption at any point.
"""
