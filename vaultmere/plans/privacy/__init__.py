"""Discovery, masking, export and erasure of personal data."""
