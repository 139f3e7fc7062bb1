-- The keys that are routable in the live profile.
SELECT * EXCLUDE (profile) FROM profile_routes WHERE profile = 'live'
