SELECT brand FROM machines WHERE trim(brand, ' ') = ''
