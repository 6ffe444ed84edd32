-- uses: country_codes
SELECT v.*, c.country_code FROM vaccinations v JOIN country_codes c ON c.iso2 = v.location_key
