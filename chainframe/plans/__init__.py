"""Jobs over the raw tables under one root folder.

Every function here takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame; the whole-pipeline jobs also write their
tables under a fresh folder of the session's checkpoint root (or under an
explicit ``out``) and return the stored result.
"""
