SELECT DISTINCT base, quote, date, rate FROM valid
