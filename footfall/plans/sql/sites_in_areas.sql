SELECT * FROM signal_sites WHERE city IN ('Juniper', 'Copper Flats') OR county IN ('Juniper', 'Copper Flats')
