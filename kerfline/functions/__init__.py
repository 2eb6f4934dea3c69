"""Column expressions for strict JSON handling and for parsing numbers, timestamps and bytes."""
