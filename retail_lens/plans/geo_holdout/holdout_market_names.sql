-- Holdout market areas (DMA names) of the media experiment, as the experiment lists them.
SELECT * FROM (VALUES ('HARTFORD & NEW HAVEN'), ('DETROIT'), ('NEW YORK'), ('HOUSTON'), ('PHILADELPHIA'),
                      ('NEW ORLEANS'), ('SANTABARBRA - SANMAR - SANLUOB'), ('NASHVILLE'), ('COLUMBUS, OH'),
                      ('ALEXANDRIA, LA'), ('EUREKA'), ('VICTORIA'), ('GREAT FALLS'), ('WATERTOWN'),
                      ('SAN ANGELO'), ('MERIDIAN'), ('JOPLIN - PITTSBURG'), ('WAUSAU - RHINELANDER'),
                      ('ROCKFORD'), ('ALBANY, GA'), ('HATTIESBURG - LAUREL'), ('MONTGOMERY (SELMA)'),
                      ('LAFAYETTE, LA'), ('BEAUMONT - PORT ARTHUR'), ('CORPUS CHRISTI'), ('SPRINGFIELD, MO'),
                      ('DAVENPORT - R. ISLAND - MOLINE'), ('COLUMBIA - JEFFERSON CITY'), ('GAINESVILLE'),
                      ('DAYTON'), ('SOUTH BEND - ELKHART'), ('LUBBOCK'), ('FLINT - SAGINAW - BAY CITY'),
                      ('TULSA'), ('LITTLE ROCK - PINE BLUFF'), ('MADISON'), ('RICHMOND - PETERSBURG'),
                      ('BIRMINGHAM (ANN & TUSC)'), ('ALBUQUERQUE - SANTA FE'), ('FT. MYERS - NAPLES')) AS t(name)
