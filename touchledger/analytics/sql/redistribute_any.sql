SELECT * EXCLUDE (direction) FROM redistributed WHERE direction = 'any_session'
