SELECT * FROM businesses
