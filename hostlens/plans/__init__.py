"""Distributed building blocks that tolerate key skew."""
