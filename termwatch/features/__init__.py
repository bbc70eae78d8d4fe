"""The three feature families: attestation (results), movement (swipes), static (admissions)."""
