SELECT base, date, quote, rate FROM observations WHERE kind = 'history'
