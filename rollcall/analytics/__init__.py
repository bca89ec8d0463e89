"""Usage reports by driver, version, runtime and server.

Parameters named ``daily`` accept either the daily table or history written by an earlier loader.
"""
