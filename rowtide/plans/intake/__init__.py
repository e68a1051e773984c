"""Landing, decoding, validating, auditing and publishing changes."""
