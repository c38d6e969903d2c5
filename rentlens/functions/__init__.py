"""Column expressions: text normalisation, phrase matching, dates, durations and the HTML tree."""
