-- The columns of the seven export files, with their place, type and constraints.
WITH sources(source_name, names, key_columns, required_columns) AS (VALUES
    ('name_basics', ['nconst', 'primary_name', 'birth_year', 'death_year', 'primary_profession',
                     'known_for_titles'], 1, 2),
    ('title_basics', ['tconst', 'title_type', 'primary_title', 'original_title', 'is_adult',
                      'start_year', 'end_year', 'runtime_minutes', 'genres'], 1, 5),
    ('title_akas', ['title_id', 'ordering_no', 'title', 'region_code', 'language_code',
                    'aka_types', 'aka_attributes', 'is_original_title'], 2, 3),
    ('title_crew', ['tconst', 'directors', 'writers'], 1, 1),
    ('title_episode', ['tconst', 'parent_tconst', 'season_number', 'episode_number'], 1, 2),
    ('title_principals', ['tconst', 'ordering_no', 'nconst', 'category', 'job',
                          'character_list'], 2, 4),
    ('title_ratings', ['tconst', 'average_rating', 'num_votes'], 1, 3)
)
SELECT source_name, column_name, place, len(names) AS width, place <= key_columns AS is_key,
       place <= required_columns AS is_required,
       CASE WHEN column_name = 'average_rating' THEN 'decimal'
            WHEN column_name IN ('birth_year', 'death_year', 'is_adult', 'ordering_no',
                                 'is_original_title', 'num_votes') THEN 'int'
            ELSE 'string' END AS kind
FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM sources)
