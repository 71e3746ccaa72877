SELECT country, registration_number, compared.* FROM @parts/stored_businesses
