SELECT * FROM $corrections_merge
