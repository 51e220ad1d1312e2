-- One person's rows of the known-titles bridge.
SELECT * FROM bridge_kwn_titles WHERE sk_person = 'nm190000001'
