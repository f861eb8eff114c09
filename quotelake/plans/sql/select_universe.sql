SELECT ticker, simbolo, description FROM instruments
