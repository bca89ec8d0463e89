"""Readers and writers for input tables, JSON exports, daily documents and output tables."""
