"""Quality checks on the raw feed and stored table for dropped, duplicate, late or unparsed data."""
