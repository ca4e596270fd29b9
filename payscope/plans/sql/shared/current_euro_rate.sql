-- Euros per dollar at the default instant.
SELECT rate FROM $fx_current_rate WHERE currency = 'EUR'
