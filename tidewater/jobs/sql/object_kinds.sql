-- Kind of each catalog type code.
SELECT * FROM (VALUES ('P', 'PROCEDURE'), ('PC', 'PROCEDURE'), ('RF', 'PROCEDURE'), ('V', 'VIEW'),
                      ('TF', 'FUNCTION'), ('FT', 'FUNCTION'), ('FN', 'FUNCTION'), ('FS', 'FUNCTION'), ('AF', 'FUNCTION')) t(code, obj_kind)
