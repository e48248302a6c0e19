"""Column expressions for strict JSON parsing, validated casts, hash keys and timezone-naive timestamps."""
