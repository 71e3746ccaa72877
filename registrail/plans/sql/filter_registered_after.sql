SELECT * FROM businesses WHERE registration_date > DATE '2020-01-01'
