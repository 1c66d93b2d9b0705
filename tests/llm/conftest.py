from hypothesis import settings

# Disable deadlines: a test's first example includes import and lookup table setup, so its timing is not representative.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
