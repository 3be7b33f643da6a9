SELECT * FROM {{load_warehouse}}
