SELECT * FROM rides WHERE $passes_rules
