"""HTTP feeds: response capture, capture monitoring, and parsing of JSON and XML bodies.

An *exchange* is a logged request and its response. Rows with the same ``request_id`` are duplicates.
"""
