"""Column expressions shared by every plan: validity, trimming, exact rounding, calendar parts."""
