SELECT * FROM businesses WHERE updated_at IS NOT NULL
